-- Bounds and validity of every report request.
WITH rq AS (
  SELECT request_id, type, date1, date2,
         (type = 'range' AND date2 IS NOT NULL) IS TRUE AS is_range,
         CAST(CASE WHEN type = 'bulanan' THEN CASE WHEN regexp_full_match(date1, '[0-9]{4}-[0-9]{1,2}')
                                                   THEN try_strptime(date1 || '-1', '%Y-%m-%d') END
                   WHEN type = 'tahunan' THEN CASE WHEN regexp_full_match(date1, '[0-9]{4}')
                                                   THEN try_strptime(date1 || '-1-1', '%Y-%m-%d') END
                   ELSE CASE WHEN regexp_full_match(date1, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                             THEN try_strptime(date1, '%Y-%m-%d') END END AS DATE) AS d1,
         CAST(CASE WHEN regexp_full_match(date2, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                   THEN try_strptime(date2, '%Y-%m-%d') END AS DATE) AS d2
  FROM report_requests),
rv AS (
  SELECT *, NOT ((date1 IS NOT NULL AND d1 IS NULL) OR (is_range AND d2 IS NULL)) AS valid FROM rq),
resolved AS (
  SELECT request_id, type, date1, date2, valid,
         CASE WHEN NOT valid THEN NULL
              WHEN type = 'mingguan' THEN CAST(d1 - CAST(isodow(d1) - 1 AS INTEGER) AS DATE)
              ELSE d1 END AS start_date,
         CASE WHEN NOT valid THEN NULL
              WHEN type = 'bulanan' THEN last_day(d1)
              WHEN type = 'tahunan' THEN CAST(d1 + INTERVAL 1 YEAR - INTERVAL 1 DAY AS DATE)
              WHEN type = 'mingguan' THEN CAST(d1 - CAST(isodow(d1) - 1 AS INTEGER) + 6 AS DATE)
              WHEN is_range THEN d2
              ELSE d1 END AS end_date
  FROM rv)
SELECT request_id, type, start_date, end_date, valid FROM resolved
