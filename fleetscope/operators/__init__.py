"""DataFrame -> DataFrame operators over samples, wide metric tables and scores.

Time-ordered operators take ``by`` (series keys, possibly empty) and ``order``
(the time column); they partition by the keys and sort by time inside each
partition, so one shuffle serves a chain of window steps.
"""
