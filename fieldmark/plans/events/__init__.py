"""Generic timeline jobs on an (entity, time, type, value) event stream."""
