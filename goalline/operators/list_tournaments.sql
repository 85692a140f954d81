-- Every loaded edition in year order.
SELECT edition_id, year, name FROM tournament_names ORDER BY year, edition_id
