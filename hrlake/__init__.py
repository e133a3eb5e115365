"""hrlake: an HR analytics and recruitment warehouse built on Spark DataFrames.

Layers:
  functions  column expressions shared by the jobs (age bands, half-up shares, JSON types)
  sources    readers and writers (Parquet inputs, CSV, JDBC, JSON Lines, dated snapshots, topics)
  operators  DataFrame -> DataFrame building blocks (cleaning, warehouse, marts, documents, model)
  streaming  Structured Streaming jobs over the candidate topic
  plans      end-to-end jobs and one (spark, data_dir) entry per published query
"""

__version__ = "0.1.0"
