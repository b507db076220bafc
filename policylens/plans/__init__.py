"""Named jobs.  Each public job takes ``(spark, data_dir)``, reads the raw tables
from ``data_dir`` and returns a DataFrame; jobs that must leave tables behind
write them under the session's checkpoint directory."""
