"""Record linkage of roster people to the parties named on property deeds, on Spark."""
