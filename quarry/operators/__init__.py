"""Reusable DataFrame -> DataFrame operators, each one Spark-native plan fragment."""
