"""Call policy, client and transports for calling the classification service from Spark tasks."""
