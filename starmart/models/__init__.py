"""Models trained on trip data using Spark MLlib or plain aggregations."""
