"""Jobs, one function per job taking (SparkSession, folder of stored tables), with reference SQL beside them."""
