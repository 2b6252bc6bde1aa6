-- Announcements with typed dates.
SELECT seq, CASE WHEN regexp_matches(date, '^\s*\d{4}[-/]\d{1,2}[-/]\d{1,2}\s*$')
                 THEN try_cast(replace(trim(date), '/', '-') AS DATE) END AS date, text
FROM notice_board
