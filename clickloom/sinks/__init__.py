"""Writers that publish results atomically and never delete user data."""
