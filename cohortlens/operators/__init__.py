"""DataFrame operators: cleaning, shares, joins, rules, models and segmentation."""
