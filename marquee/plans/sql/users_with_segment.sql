SELECT u.user_id, u.age,
       CASE WHEN u.age BETWEEN 18 AND 35 THEN '18-35'
            WHEN u.age BETWEEN 36 AND 50 THEN '36-50'
            WHEN u.age >= 51 THEN '50+' END AS age_band,
       u.occupation_code, o.occupation,
       COALESCE(u.age >= 18, FALSE) AS adult
FROM users u LEFT JOIN occupations o ON u.occupation_code = o.occupation_code
