-- Sessions that searched exactly one of the wanted keywords.
SELECT DISTINCT session_id FROM user_visit_action WHERE search_keyword IN ('火锅', '小龙虾', 'bubble tea')
