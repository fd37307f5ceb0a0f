"""tillroll: business analytics on Spark DataFrames.

Operators (``tillroll.operators``) are domain-free building blocks; analyses
(``tillroll.plans``) compose them into the questions a data team asks of
loyalty, delivery, subscription, banking, weekly sales, clickstream, retail
basket and interest-metric data.  Every function returns a lazy DataFrame built
from Spark's own expressions, so Catalyst prunes columns, pushes filters into
the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
