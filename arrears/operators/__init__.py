"""DataFrame -> DataFrame operators of the warehouse, the task mart, the
reports and the what-if analysis."""
