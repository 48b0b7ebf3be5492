"""Small models trained on all trips. Scoring uses column expressions and supports streaming."""
