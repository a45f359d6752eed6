"""What jobs need from the cluster: a session, a shared folder, and actions that run side by side."""
