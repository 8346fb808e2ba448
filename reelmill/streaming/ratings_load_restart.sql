SELECT user_id, movie_id, rating, rated_epoch, count(*) AS copies FROM ratings GROUP BY ALL
