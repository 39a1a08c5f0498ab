-- Users aged 20 to 50 inclusive.
SELECT * FROM user_info WHERE age BETWEEN 20 AND 50
