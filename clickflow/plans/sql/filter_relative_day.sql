-- Actions of the day before 2026-03-15.
SELECT * FROM user_visit_action WHERE date = '2026-03-14'
