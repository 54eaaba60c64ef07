"""Tree models.

* ``forest`` and ``boosting`` define the learners.
* ``grove`` stores trained forests as tables, and prunes and averages them as DataFrames.
* ``wave`` implements the distributed passes and shuffles that grow trees and score rows.
* ``growth`` and ``splits`` implement the numeric routines that each task runs on its partition.

Spark ML's trees are not used because they have no leaf cap, random thresholds, per-tree feature
sets or second-order boosting, and because they keep a whole unpruned forest in one process.
"""
