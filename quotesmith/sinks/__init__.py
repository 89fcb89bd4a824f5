"""Writers: versioned keyed tables, partitioned appends, the topic and the console."""
