"""classpulse: training-feedback and learning-time analytics on Spark.

Two families of jobs live here:

* class feedback analytics: long survey export lines become one typed
  response per learner and session title, then ratings, leaderboards,
  walls of top and low instructors with streaks, comment feeds, catalog
  scores and chat digests are computed from them;
* exercise time calibration: landed lesson trees are flattened, pooled
  across learners by replaying calibration requests and compared with each
  module's recommended time.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own functions. ``classpulse.plans`` wires them to the landed tables.
"""

__version__ = "0.1.0"
