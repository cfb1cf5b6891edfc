"""Jobs that read the tables of a data folder and run one analysis each.

Every job takes (spark, data_dir) and returns a DataFrame; the study jobs chain
the operators the way an analyst runs the workflow end to end.
"""
