"""Predictive models. Features are built with Spark aggregations and models are trained with Spark ML."""
