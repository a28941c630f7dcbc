"""The jobs. Each takes ``(spark, data_dir)``, reads the input tables stored as
``<data_dir>/<table>.parquet``, does its work on Spark and returns a DataFrame
(lazy where it can be; jobs that write keep their files in a fresh folder
under ``spark.checkpoint.dir``)."""
