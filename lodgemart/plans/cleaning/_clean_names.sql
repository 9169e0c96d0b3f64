SELECT name.place AS neighbourhood, region.place AS neighbourhood_group
FROM neighbourhoods
LEFT JOIN parsed_labels AS name ON name.text = neighbourhood
LEFT JOIN parsed_labels AS region ON region.text = neighbourhood_group
