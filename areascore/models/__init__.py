"""Models fitted on the observations and the municipalities' theme profiles.

All full scans of the data run in Spark. NumPy is only used to solve systems whose size depends on the number of
themes, years or features, or to process a bounded batch within a task.
"""
