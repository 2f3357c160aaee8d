"""Bird registry: which samples and loggers each bird has, and which loggers are still out."""
