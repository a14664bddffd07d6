SELECT obs_id, segment, features[1] AS x0, features[2] AS x1, features[3] AS x2, y
FROM observations
