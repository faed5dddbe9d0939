"""Jobs that process the notes table and the note service's API call log."""
