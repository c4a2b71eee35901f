"""Feature scaling, k-means and PCA implemented with DataFrame aggregations.

MLlib's implementations do not suit these jobs: its scaler uses the sample standard deviation, and
its k-means can neither accept initial centres nor share a data scan across initialisations.
"""
