"""Models that predict whether a first attempt is correct, all trained on distributed data.

A learner is a frozen dataclass of hyperparameters with a ``predict(train, rows)`` method, which
fits on a :class:`~firsttry.models.training.TrainingSet` and returns ``row_id``, ``label`` and
``prediction`` for each input row. Randomness is derived from hashes of row IDs and a seed, so
results are reproducible and stable across task retries.
"""
