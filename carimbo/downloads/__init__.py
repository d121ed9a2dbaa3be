"""Download and land XML files by access key: requests, archives, processed-key state and reports."""
