WITH
-- with: final_notes
FROM final_notes
