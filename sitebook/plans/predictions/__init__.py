"""Predictive models for prices, durations, vendors and demand.

Each job with a `cut_off` trains only on data from before that date and predicts the remaining
rows, so its output also serves as a holdout evaluation of the model.
"""
