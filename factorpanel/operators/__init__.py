"""``DataFrame -> DataFrame`` building blocks: time series, cross-section, joins, panel
assembly, text, model, importance, ranking evaluation and run checks."""
