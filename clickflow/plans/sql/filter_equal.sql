-- Users whose sex is exactly 'female'.
SELECT * FROM user_info WHERE sex = 'female'
