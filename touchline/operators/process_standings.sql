-- The stored pipeline returns the title summary of the stored raw standings.
SELECT * FROM ({{hypothesis_summary}})
