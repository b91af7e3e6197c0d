-- Flower columns renamed by position.
SELECT flower_id, sepallength AS sepal_length, sepalwidth AS sepal_width,
       petallength AS petal_length, petalwidth AS petal_width, species
FROM flowers
