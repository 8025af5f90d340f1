"""Jobs that analyse searches and the channels they return."""
