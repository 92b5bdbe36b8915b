"""Classifiers that predict whether a runner places, trained for many groups at once in shared data passes."""
