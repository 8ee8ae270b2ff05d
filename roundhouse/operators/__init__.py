"""DataFrame -> DataFrame operators over record frames, rounds and store logs."""
