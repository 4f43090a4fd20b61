SELECT datekey, sale_date AS calendar_date, year, month, week
FROM calendar_days LEFT JOIN days USING (datekey)
