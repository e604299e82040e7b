"""Jobs over the stored logs: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` is a folder holding the tables as `<name>.parquet`. Jobs that
must store results (quarantines, dead letters, versioned tables, outputs)
write them below the cluster's shared folder (`spark.checkpoint.dir`) and
return what they stored, read back.
"""
