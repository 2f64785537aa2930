"""headwaylab: Spark jobs for designing public-transport field experiments.

From recorded departures, hourly headway summaries and route rosters the
library works out target headways, the seats to pay for on each route and
what they cost, and it assigns stages to treatment and control with a
reproducible stratified draw.  Every job is a DataFrame transformation built
from Spark's own expressions, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
