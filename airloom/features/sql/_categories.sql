-- The health categories as bands of the whole index, to be joined with BETWEEN.
SELECT * FROM (VALUES
    ('-inf'::DOUBLE, -1, 5, 'Hazardous'),
    (0, 50, 0, 'Good'),
    (51, 100, 1, 'Moderate'),
    (101, 150, 2, 'Unhealthy for Sensitive Groups'),
    (151, 200, 3, 'Unhealthy'),
    (201, 300, 4, 'Very Unhealthy'),
    (301, 'inf'::DOUBLE, 5, 'Hazardous')
) bands(low, high, category, label)
