"""DataFrame -> DataFrame operators over spending rows and fitted models."""
