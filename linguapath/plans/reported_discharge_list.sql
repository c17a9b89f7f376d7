SELECT DISTINCT r.month, pathway_id, m.majority, r.end_code, e.label AS definition
FROM completed_course r
JOIN ($pathway_majority_language) m USING (pathway_id)
JOIN end_code_label e ON e.code = r.end_code AND e.code <> '95'
