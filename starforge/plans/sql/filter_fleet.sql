-- Reports of the nine requested types, repeats kept.
SELECT * FROM position_reports
WHERE aircraft_code IN ('E170', 'E75L', 'E75S', 'E190', 'E290', 'E195', 'E295', 'E135', 'E145')
