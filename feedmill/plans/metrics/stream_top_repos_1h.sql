SELECT * FROM {{hourly_top_repos}}
