SELECT DISTINCT * FROM session_results
