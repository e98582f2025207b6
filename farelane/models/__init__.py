"""Feature encoding, training, evaluation, persistence and scoring for the fare and traveller models."""
