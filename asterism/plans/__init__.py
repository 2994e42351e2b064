"""End-to-end batch jobs that validate arguments, run operators and publish the results."""
