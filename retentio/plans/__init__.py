"""The flow as stages, one function per job, the refresh, reference SQL."""
