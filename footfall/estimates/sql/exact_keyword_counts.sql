SELECT search_keyword AS keyword, count(*) AS searches FROM user_visit_action WHERE keyword <> '' GROUP BY keyword
