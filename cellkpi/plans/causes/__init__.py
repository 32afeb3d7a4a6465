"""Jobs that train, apply and explain the root-cause classifier."""
