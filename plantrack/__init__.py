"""Spark-native plan-adherence reports over daily backlog exports."""
