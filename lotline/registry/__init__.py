"""Land and parse public study registry responses and match them to trial sites."""
