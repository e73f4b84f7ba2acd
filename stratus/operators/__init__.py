"""DataFrame-to-DataFrame operators of the observation pipeline; batch and streaming input alike."""
