"""Fleet analytics as DataFrame-to-DataFrame transformations, independent of storage locations.

Arguments named `readings`, `statuses` and `faults` are the validated, typed rows of the three logs.
`records` are rows of the sensor store, and `predictions` are rows of the prediction table.

Some plans trigger Spark jobs eagerly while being built, to inspect the data distribution or to
count one side of a join before broadcasting it.
"""
