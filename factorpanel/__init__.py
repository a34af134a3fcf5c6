"""factorpanel: equity panel analytics on Spark.

Landed company financials, daily quotes and filing text become a monthly
ticker panel of factors; a boosted classifier ranks companies against their
sector and its rankings are evaluated out of sample.

Layout:

* ``sources``    readers of the landed tables and the stage-table store
* ``functions``  column expressions shared by the operators
* ``operators``  ``DataFrame -> DataFrame`` building blocks
* ``plans``      the stages that chain operators and persist stage tables,
                 and the named queries over a folder of landed tables
* ``streaming``  Structured Streaming versions of the incremental stages
"""

__version__ = "0.1.0"
