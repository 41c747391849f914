-- The newest account of each login.
SELECT login AS actor_login, * EXCLUDE (login) FROM actor_profiles
QUALIFY row_number() OVER (PARTITION BY login ORDER BY actor_id DESC) = 1
