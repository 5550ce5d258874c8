"""Customer retention analytics on Spark: segmentation, churn risk, lifetime value and campaign uplift.

* ``functions`` builds column expressions.
* ``operators`` transforms DataFrames and fits models.
* ``sources`` reads inputs and publishes outputs.
* ``plans`` composes these into queries and jobs for each business domain.
* ``streaming`` updates results as new data arrives.
"""
