"""Run tests and parametrized cases concurrently, since Spark jobs on small tables are mostly idle."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

_THREADS = 6
_SHAREABLE_FIXTURES = {"spark", "strained", "sample_dir", "awkward_dir", "empty_dir"}


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, prepare: Callable[..., Callable[[], None]]
) -> Iterator[dict[str, Future]]:
    """Start ``prepare(**parameters)()`` for each selected test that uses the requesting fixture.

    Yield the futures, keyed by test node ID.
    """
    items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    checks = {item.nodeid: prepare(**item.callspec.params) for item in items}
    pool = ThreadPoolExecutor(_THREADS)
    try:
        yield {node_id: pool.submit(check) for node_id, check in checks.items()}
    finally:
        pool.shutdown(cancel_futures=True)


class ConcurrentTestPlugin:
    """Run a directory's ``side_by_side`` tests concurrently when pytest reaches the first one.

    Tests that need fixtures other than the Spark sessions, data directories and ``tmp_path`` are excluded.
    """

    def __init__(self) -> None:
        self._finished: dict[str, Future] = {}

    @pytest.hookimpl(tryfirst=True)
    def pytest_pyfunc_call(self, pyfuncitem: pytest.Function) -> bool | None:
        if not _can_run_concurrently(pyfuncitem):
            return None
        if pyfuncitem.nodeid not in self._finished:
            items = (
                item
                for item in pyfuncitem.session.items
                if item.path.parent == pyfuncitem.path.parent
            )
            kwargs_by_item = {
                item: _resolve_arguments(item, pyfuncitem._request)
                for item in filter(_can_run_concurrently, items)
            }
            with ThreadPoolExecutor(_THREADS) as pool:
                self._finished |= {
                    item.nodeid: pool.submit(item.obj, **kwargs_by_item[item])
                    for item in kwargs_by_item
                }
        self._finished[pyfuncitem.nodeid].result()
        return True


def _parameters(item: pytest.Function) -> dict:
    return item.callspec.params if hasattr(item, "callspec") else {}


def _fixture_names(item: pytest.Function) -> set[str]:
    return inspect.signature(item.obj).parameters.keys() - _parameters(item).keys()


def _can_run_concurrently(item: pytest.Function) -> bool:
    fixtures = _fixture_names(item) - {"tmp_path"}
    return (
        bool(item.get_closest_marker("side_by_side") and fixtures)
        and fixtures <= _SHAREABLE_FIXTURES
    )


def _resolve_arguments(item: pytest.Function, request: pytest.FixtureRequest) -> dict:
    arguments = {
        name: request.getfixturevalue(name)
        for name in _fixture_names(item) & _SHAREABLE_FIXTURES
    }
    if "tmp_path" in _fixture_names(item):
        arguments["tmp_path"] = request.getfixturevalue("tmp_path_factory").mktemp(
            "test"
        )
    return arguments | _parameters(item)
