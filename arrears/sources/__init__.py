"""Sources and sinks: declared feed schemas, feed readers and the stored
warehouse and mart tables."""
