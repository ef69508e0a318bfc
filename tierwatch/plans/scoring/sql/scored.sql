-- Every known supplier with records, scored against the whole population.
WITH ranges AS ({factor_ranges})
{scores_from_ranges}
