"""DataFrame-to-DataFrame operators.

* ``normalize``  -- annual series, wide matrix, CO2e restatement, forward fill, regimes, labels.
* ``crosswalk``  -- label pieces, last-wins mapping to sectors and subsectors, formula terms, coverage.
* ``compare``    -- harmonized inventories and the aggregate-up comparison tables.
* ``reconcile``  -- signed formulas, horizons, strict-year roll-ups, availability, ratios, breakdowns.
* ``dashboard``  -- the country-sector snapshot panels: trends, hotspots, classes, leaders, changes.
* ``assets``     -- asset history and the largest assets.
* ``cities``     -- city facts, city downloads and the city page trend.
* ``extracts``   -- precomputed panel, asset and city extracts.
"""
