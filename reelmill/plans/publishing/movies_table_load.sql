-- uses: movies_with_ratings
SELECT * REPLACE (
    if(country IS NULL, NULL, to_json(country)::VARCHAR) AS country,
    if(distributor IS NULL, NULL, to_json(distributor)::VARCHAR) AS distributor,
    if(producers IS NULL, NULL, to_json(producers)::VARCHAR) AS producers,
    if(director IS NULL, NULL, to_json(director)::VARCHAR) AS director,
    if(starring IS NULL, NULL, to_json(starring)::VARCHAR) AS starring,
    if(cinematography IS NULL, NULL, to_json(cinematography)::VARCHAR) AS cinematography,
    if(editors IS NULL, NULL, to_json(editors)::VARCHAR) AS editors,
    if(writers IS NULL, NULL, to_json(writers)::VARCHAR) AS writers,
    if(composers IS NULL, NULL, to_json(composers)::VARCHAR) AS composers,
    if(based_on IS NULL, NULL, to_json(based_on)::VARCHAR) AS based_on
)
FROM movies_with_ratings
